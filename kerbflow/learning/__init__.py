"""Models trained on the telemetry. Training aggregates over all examples, without sampling."""
