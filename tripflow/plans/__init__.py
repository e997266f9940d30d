"""End-to-end jobs composed from the operators: models, loads, reports and analyses."""
