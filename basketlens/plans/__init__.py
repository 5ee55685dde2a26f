"""Whole jobs: preparation, return-risk classification and customer segmentation, with their writes."""
