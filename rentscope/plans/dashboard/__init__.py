"""The dashboard extract and the queries for each dashboard page."""
