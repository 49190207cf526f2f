"""feedfold: Spark jobs that turn raw daily report feeds into a clean per-country summary."""
