"""Jobs of the ride-fare application.

Each job takes a SparkSession and the folder holding the raw tables, reads
what it needs, writes its side outputs (tables, files, models) under the
dataset's workspace folder, and returns its result as a DataFrame.
"""
