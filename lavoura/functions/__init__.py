"""Column expressions used by the jobs: cleaning rules, parsers, codes and geometry helpers."""
