SELECT * FROM bus_gold
