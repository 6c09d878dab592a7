"""Revenue and customer analyses beyond the standard reports."""
