"""Models trained on request logs. Predictive models include holdout evaluation metrics."""
