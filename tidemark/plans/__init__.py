"""Load specifications, the loads, and the reports built on them."""
