"""ML models for lead times, failure risk, demand, recommendations and customer segmentation."""
