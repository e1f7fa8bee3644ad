"""Jobs and reports, grouped by subject.

Each is a function that takes a SparkSession and an input directory of tables, and returns a DataFrame. Jobs that write
also take an ``output_dir``, which defaults to a scratch directory. Jobs are idempotent: rerunning one with the same
output directory and run time completes any missing output without duplicating anything.

Where a result can be expressed in DuckDB, a ``.sql`` file next to the job provides a reference query, and the tests
compare the two.
"""
