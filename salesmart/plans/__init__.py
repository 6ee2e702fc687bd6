"""Jobs that compose operators into loads, reports and checks over stored or source tables."""
