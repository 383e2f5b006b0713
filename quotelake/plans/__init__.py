"""Layer jobs over a table store: bronze load, silver, gold, dimension, the daily refresh."""
