"""Driver ratings and machine learning models built on silver laps."""
