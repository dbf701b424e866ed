"""Training-data operators: one module for each, as Spark jobs over document tables."""
