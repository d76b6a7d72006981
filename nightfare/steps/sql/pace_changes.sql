SELECT *, occupancy_rates - occupancy_rates_past AS gain FROM {occupancy_pace}
