"""Lost items: the loss mart, its export, reconciliation with the scan log, and risk scoring."""
