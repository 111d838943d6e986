"""DataFrame-in, DataFrame-out building blocks: parsing, rules, classification, visits, audiences."""
