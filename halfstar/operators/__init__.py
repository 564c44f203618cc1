"""DataFrame operators that clean, join, rank, split and profile ratings."""
