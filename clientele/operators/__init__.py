"""Reusable DataFrame operators: cleaning, exact distributed ordering, profiling,
sales aggregates and the batched model-fitting driver."""
