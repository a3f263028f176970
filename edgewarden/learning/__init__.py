"""Graph machine learning models. All are deterministic and trained with joins and aggregations."""
