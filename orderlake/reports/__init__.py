"""Revenue and customer reports, and the runner for saved SQL reports."""
