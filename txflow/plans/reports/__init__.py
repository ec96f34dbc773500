"""Financial reports by region, merchant, currency and account."""
