"""Market reports over the warehouse tables."""
