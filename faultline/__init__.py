"""faultline: defect-data preparation on Spark.

Turns labelled, imbalanced tables of static code metrics into model-ready
data: ARFF ingest with label and schema unification, cleaning, profiling,
exact stratified splits, constant / correlation / VIF pruning, train-fitted
median imputation and robust scaling, SMOTE oversampling, mutual-information
and forest-based feature selection with a logistic check, and code metrics
computed over tables of Python source files.

Every operator is a DataFrame-to-DataFrame function or a pyspark.ml
Estimator/Model; only small aggregates (per-column statistics, O(p^2)
matrices, bucket counts) ever reach the Spark driver.
"""

__version__ = "0.1.0"
