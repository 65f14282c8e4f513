"""DataFrame transformations: relational basics, passenger reports and
families, travel groups, ordered sequences (runs, transitions, gaps,
running maxima), topic records, directory trees, manifests and survival
predictions."""
