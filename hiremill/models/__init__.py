"""Models that infer missing posting attributes: job level, pay, job profile and technologies."""
