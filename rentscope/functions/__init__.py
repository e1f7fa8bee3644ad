"""Column expressions. All run natively in the JVM, except for the HTML parser."""
