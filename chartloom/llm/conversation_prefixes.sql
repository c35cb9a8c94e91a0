WITH turn_lists AS $conversation_turns SELECT * FROM $prefix_nodes
