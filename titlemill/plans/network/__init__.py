"""Graph analysis of the warehouse's job titles: families, paths, rankings and merge candidates."""
