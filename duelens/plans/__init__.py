"""Reports and analyses over the warehouse tables."""
