"""Models for estimating baseline sales and explaining sales drops."""
