"""Statistical and matching analyses that go beyond the standard reports."""
