"""Models for imputing missing values and detecting unusual close approaches."""
