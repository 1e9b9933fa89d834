"""Reading the star's tables with their declared schemas, and conforming incoming rows."""
