"""Point pattern analysis without a predefined grid."""
