"""Column expression helpers. All run natively in the JVM except the HTML helper, which uses a Python UDF."""
