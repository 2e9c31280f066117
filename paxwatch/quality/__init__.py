"""Data quality checks that find errors in the feed and measure their impact on the indicators."""
