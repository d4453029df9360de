"""DataFrame -> DataFrame operators over the message log and the orders feed."""
