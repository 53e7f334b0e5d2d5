"""riskline: screening-risk modelling on Spark.

Cleans versioned intake records, trains and compares binary classifiers across
decision thresholds, selects and explains a winner, and scores requests in bulk
or as a stream into risk bands.  Every job is a DataFrame plan; only model
parameters and small statistics ever reach the Spark driver.
"""
