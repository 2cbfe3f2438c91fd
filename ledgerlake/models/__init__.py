"""Predictive models over the cleaned tables, trained on aggregate features with Spark MLlib."""
