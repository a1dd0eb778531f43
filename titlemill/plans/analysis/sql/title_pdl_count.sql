${most_related}
