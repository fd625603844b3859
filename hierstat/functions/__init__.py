"""Column expressions, distribution tails, name cleaning and the model algebra."""
