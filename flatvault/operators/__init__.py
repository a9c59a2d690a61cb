"""DataFrame operators: history, snapshot replay, hub, cuts, coordinates, search, cars, pages."""
