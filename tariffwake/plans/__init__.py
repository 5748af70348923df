"""Lane runs and the full activation cycle, as composed DataFrame plans."""
