"""NumPy model code that runs inside Spark tasks, since Spark has no built-in recurrent neural network."""
