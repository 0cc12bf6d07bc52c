"""Query plans: silver transforms, loads, the gold view and the reports over them."""
