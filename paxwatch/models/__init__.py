"""Statistical models that go beyond the monitor's fixed thresholds."""
