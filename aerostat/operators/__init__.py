"""DataFrame-to-DataFrame operators: flatten, per-station series, ordered comparisons."""
