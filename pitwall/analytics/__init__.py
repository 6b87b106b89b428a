"""Race results, pace and tyre analysis over silver laps."""
