"""loam: DataFrame jobs for machine-learning data work on Spark.

Profiling, feature engineering, text, image and audio dataset preparation,
splitting and batching, MLlib fitting, batch scoring and evaluation.
"""
