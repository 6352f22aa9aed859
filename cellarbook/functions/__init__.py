"""Column-level functions: parsing, calendar and money arithmetic, all Spark built-ins."""
