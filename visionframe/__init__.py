"""visionframe: Spark-native data work for image classification.

Operators are plain functions from DataFrame to DataFrame.  They cover the
whole life of an image-classification dataset: listing labelled image trees,
cleaning and splitting manifests, decoding and augmenting images, scoring
feature tables with stored classifier heads, evaluating models, training a
classifier head on exported features, and analysing training history.

Sub-packages:

- ``functions``: column expressions (paths, reproducible random draws, vector
  math) and small per-image kernels used inside Arrow batches.
- ``sources``: readers and writers (manifests, class lists, history, model
  tables, evaluation and prediction files).
- ``operators``: the DataFrame operators.
- ``plans``: end-to-end jobs that read the input tables from a folder and
  chain operators.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
