"""Jobs that turn raw advertisements into clean listings."""
