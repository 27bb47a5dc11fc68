"""A Spark retail sales warehouse that builds a star schema, reports and models from order files."""
