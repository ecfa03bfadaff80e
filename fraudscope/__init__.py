"""fraudscope: card-fraud risk analytics as Spark jobs.

Cleans landed transaction and account feeds, builds per-account behaviour
features, trains, evaluates and explains fraud classifiers, scores accounts in
batch or on a stream, and monitors data quality, drift and calibration.
"""

__version__ = "0.1.0"
