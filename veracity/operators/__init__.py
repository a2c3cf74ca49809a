"""DataFrame-to-DataFrame operators: cleaning, dashboards, exploration, features, models, evaluation."""
