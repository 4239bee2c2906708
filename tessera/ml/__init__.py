"""``pyspark.ml`` estimators and models, and the solvers and validation behind them."""
