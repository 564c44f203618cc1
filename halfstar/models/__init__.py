"""Rating prediction models. Fitted parameters are stored in distributed tables."""
