"""Parse fetched HTML into tables and elements that can be queried with Spark expressions."""
