"""The reports: each assembles operators into one lazy Spark plan."""
