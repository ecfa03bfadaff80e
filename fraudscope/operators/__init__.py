"""DataFrame-to-DataFrame operators: cleaning, features, sampling, models, metrics, monitors."""
