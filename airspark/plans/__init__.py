"""The jobs themselves: reports, analyses, checks, loads and forecasts."""
