"""Jobs: each takes a SparkSession and the folder holding the landed tables.

The functions here read the tables, compose operators and return a
DataFrame; nothing is collected to the driver.
"""
