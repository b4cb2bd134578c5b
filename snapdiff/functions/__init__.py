"""Column expressions composed of Spark built-in functions. They read no data and use no Python UDFs."""
