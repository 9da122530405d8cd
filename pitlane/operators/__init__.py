"""DataFrame-to-DataFrame operators: laps and as-of joins, features, wear, scores, reports, models and
training sets. Each takes and returns DataFrames and composes with ``DataFrame.transform``."""
