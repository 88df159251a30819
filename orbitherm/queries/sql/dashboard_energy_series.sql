SELECT craft_id, bin_start, energy_received_sa AS energy
FROM $preprocess_train_features
QUALIFY bin_start <= (max(bin_start) OVER (PARTITION BY craft_id))::DATE
