"""Reading delivered data: landed extract rows, incoming CSV files and the delivery manifest."""
